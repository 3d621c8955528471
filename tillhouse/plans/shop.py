"""Run context for reading, computing and publishing the shop's sources and models by name."""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import UTC, date, datetime
from inspect import signature
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import literal
from tillhouse.operators.relations import Relation
from tillhouse.plans.models import MODELS, get_dependencies, get_layer, with_upstream
from tillhouse.run import RunConfig
from tillhouse.sources.loads import get_load_watermark, filter_since_watermark
from tillhouse.sources.parquet import read_source, source_path
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import GOLD, RAW, SILVER, Warehouse

REFRESHED_AT = "refreshed_at"


class Shop:
    """Provides the shop's sources and models for a single pipeline run.

    With a ``data_dir``, sources are read from its Parquet files. Without one, the run uses the warehouse's
    raw tables, and reads each existing gold table until this run replaces it.

    Every published row has the run timestamp in ``refreshed_at``. DataFrames returned here omit that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        run: RunConfig = RunConfig(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run = run
        self._stamp = f"{literal(datetime.now(UTC))} AS {REFRESHED_AT}"
        self._published: set[str] = set()
        self._given: dict[str, DataFrame] = {}
        self._warehouse: Warehouse | None = None
        self._opening = Lock()
        self._publishing: dict[str, Lock] = {}

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse, opened lazily on first access."""
        with self._opening:
            if self._warehouse is None:
                self._warehouse = Warehouse(
                    self.spark, self.run.warehouse_dir, self.run.database_prefix
                )
        return self._warehouse

    def on(self, as_of: date) -> "Shop":
        """Return a new run context for ``as_of`` that uses the same data and warehouse."""
        shop = Shop(self.spark, self.data_dir, replace(self.run, as_of=as_of))
        shop._warehouse = self.warehouse
        return shop

    def read(self, name: str) -> DataFrame:
        """Read a source or model. A model that has not been published is computed from its inputs."""
        if name in self._given:
            return self._given[name]
        if self.data_dir and name in SCHEMAS:
            return read_source(self.spark, self.data_dir, name)
        layer = get_layer(name)
        if name in self._published:
            return self.spark.table(self.warehouse.full_name(layer, name)).drop(
                REFRESHED_AT
            )
        if layer == RAW or (
            layer == GOLD
            and not self.data_dir
            and self.warehouse.table(GOLD, name).exists()
        ):
            return self.warehouse.table(layer, name).read().drop(REFRESHED_AT)
        return self.apply(MODELS[name].function)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Override a source or model with ``df`` for subsequent reads."""
        self._given[name] = df

    def compute_once(self, name: str, columns: Collection[str] = ("*",)) -> None:
        """Materialize the selected columns of a model so its consumers in this run don't each recompute it."""
        self.substitute(name, materialize(self.read(name).select(*columns)))

    def apply(self, func: Callable[..., DataFrame], **options) -> DataFrame:
        """Call a function, injecting sources, models and the run date by parameter name."""
        inputs = {
            name: self.read(name)
            for name in get_dependencies(func)
            if name not in options
        }
        return func(**inputs, **self._run_date_for(func) | options)

    def refresh(self, *names: str) -> DataFrame:
        """Publish the models in order and return the last one."""
        for name in names:
            self.publish(name)
        return self.read(names[-1])

    def publish(
        self, name: str, after: Collection[str] = (), incremental: bool = False
    ) -> None:
        """Publish a source or model to the warehouse, at most once per run. This method is thread-safe.

        Upstream models listed in ``after`` are published first; a table's other inputs are computed on demand.
        With ``incremental``, a model that supports merging is merged into its existing rows instead of rebuilt.
        """
        for node in with_upstream([name]):
            if node == name or node in after:
                with self._publishing.setdefault(node, Lock()):
                    if node not in self._published:
                        self._publish(node, incremental)
                        self._published.add(node)

    def _publish(self, name: str, incremental: bool) -> None:
        layer = get_layer(name)
        if layer == SILVER:
            self._publish_view(name)
        elif layer == GOLD:
            self._publish_table(name, incremental)
        elif self.data_dir and name in SCHEMAS:
            self.warehouse.link(
                RAW, name, SCHEMAS[name], source_path(self.data_dir, name)
            )
        else:
            self.warehouse.table(RAW, name).register()

    def _publish_view(self, name: str) -> None:
        model = MODELS[name].function
        relations = {
            upstream: self._relation(upstream) for upstream in get_dependencies(model)
        }
        query = model.sql(**relations, **self._run_date_for(model))
        self.warehouse.publish_view(
            SILVER, name, f"SELECT *, {self._stamp} FROM ({query})"
        )

    def _publish_table(self, name: str, incremental: bool) -> None:
        model = MODELS[name]
        table = self.warehouse.table(GOLD, name)
        watermark = new_loads_df = None
        if model.merge:
            source_df = self.read(model.loaded_from)
            watermark = get_load_watermark(source_df)
            new_loads_df = filter_since_watermark(
                source_df, table.progress() if incremental else None
            )
        if new_loads_df is None:
            df = self.apply(model.function)
        else:
            df = self.apply(model.merge, stored=table.read(), new_loads=new_loads_df)
        table.replace(df.selectExpr("*", self._stamp), progress=watermark)

    def _relation(self, name: str) -> Relation:
        """Return the SQL relation for a view's input, publishing the input first so it exists in the catalog."""
        self.publish(name)
        full_name = self.warehouse.full_name(get_layer(name), name)
        return (
            f"(SELECT * EXCEPT ({REFRESHED_AT}) FROM {full_name})"
            if name in MODELS
            else full_name
        )

    def _run_date_for(self, func: Callable[..., DataFrame]) -> dict:
        return (
            {"as_of": self.run.as_of} if "as_of" in signature(func).parameters else {}
        )
