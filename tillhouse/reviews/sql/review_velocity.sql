WITH periods AS (
    SELECT grain, span, date_trunc(grain, review_date)::DATE AS period_start, count(*) AS review_count
    FROM raw_reviews, (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)) AS grains(grain, span)
    WHERE review_date NOTNULL
    GROUP BY ALL
)
SELECT
    this.grain, this.period_start, this.review_count,
    if(
        this.period_start > min(this.period_start) OVER (PARTITION BY this.grain),
        this.review_count - ifnull(earlier.review_count, 0),
        NULL
    ) AS change_from_previous
FROM periods AS this LEFT JOIN periods AS earlier
    ON earlier.grain = this.grain AND earlier.period_start + earlier.span = this.period_start
