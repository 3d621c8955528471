WITH lines AS (
    SELECT file_name, line_no, if(
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
        NULL
    ) AS fields
    FROM customer_export_lines
), matched AS (
    SELECT
        line.file_name, line.line_no,
        header.line_no ISNULL AS lacks_header,
        ifnull(len(line.fields) <> len(header.fields), true) AS is_misshapen,
        [nullif(line.fields[list_position(header.fields, name)], '') FOR name IN [
            'customer_id', 'first_name', 'last_name', 'email', 'phone', 'date_of_birth', 'created_at',
            'updated_at', 'customer_lifetime_value', 'acquisition_channel', 'loyalty_points'
        ]] AS cell
    FROM lines AS line LEFT JOIN lines AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no <> 1
), typed AS (
    SELECT *, {
        customer_id: if(regexp_full_match(cell[1], '-?\d+'), try_cast(cell[1] AS BIGINT), NULL),
        first_name: cell[2], last_name: cell[3], email: cell[4], phone: cell[5],
        date_of_birth: if(try_cast(cell[6] AS DATE)::TEXT = cell[6] AND len(cell[6]) = 10,
            try_cast(cell[6] AS DATE), NULL),
        created_at: if(try_cast(cell[7] AS TIMESTAMP)::TEXT = cell[7] AND len(cell[7]) = 19,
            try_cast(cell[7] AS TIMESTAMP), NULL),
        updated_at: if(try_cast(cell[8] AS TIMESTAMP)::TEXT = cell[8] AND len(cell[8]) = 19,
            try_cast(cell[8] AS TIMESTAMP), NULL),
        customer_lifetime_value: if(regexp_full_match(cell[9], '-?\d+(\.\d{1,2})?'),
            try_cast(cell[9] AS DECIMAL(18, 2)), NULL),
        acquisition_channel: cell[10],
        loyalty_points: if(regexp_full_match(cell[11], '-?\d+'), try_cast(cell[11] AS BIGINT), NULL)
    } AS account
    FROM matched
), judged AS (
    SELECT *, CASE
        WHEN lacks_header THEN 'no_header'
        WHEN is_misshapen THEN 'bad_shape'
        WHEN cell[1] NOTNULL AND account.customer_id ISNULL
            OR cell[6] NOTNULL AND account.date_of_birth ISNULL
            OR cell[7] NOTNULL AND account.created_at ISNULL
            OR cell[8] NOTNULL AND account.updated_at ISNULL
            OR cell[9] NOTNULL AND account.customer_lifetime_value ISNULL
            OR cell[11] NOTNULL AND account.loyalty_points ISNULL THEN 'bad_value'
    END AS reject_reason
    FROM typed
)
SELECT file_name, line_no, unnest(if(reject_reason ISNULL, account, NULL)), reject_reason FROM judged
