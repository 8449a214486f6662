"""The transform graph: raw tables -> staging -> intermediate models -> marts.

`Model` builds every relation lazily and at most once per instance.  Jobs
that publish many tables do not use it directly for the marts; they write
staged tables first and build the marts over what they read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgermatch.operators import marts, reconcile, staging
from ledgermatch.sources.lookups import typed_event_types, typed_traffic_sources
from ledgermatch.sources.tables import RawTables


class Model:
    """Lazily built relations of one set of raw tables.

    With `checkpoint_keyed`, the two keyed feeds are checkpointed (written
    once to the session's checkpoint folder) the first time they are needed.
    Queries that combine several marts use it: each branch of their plan
    prunes different columns, so Spark cannot reuse one branch's staging
    shuffle in another and would otherwise stage the feeds once per branch.
    """

    def __init__(self, raw: RawTables, keyed_client: DataFrame | None = None, keyed_server: DataFrame | None = None,
                 checkpoint_keyed: bool = False):
        self.raw = raw
        self._keyed_client = keyed_client
        self._keyed_server = keyed_server
        self.checkpoint_keyed = checkpoint_keyed

    def _pin(self, df: DataFrame) -> DataFrame:
        """Write `df` once as parquet in the shared folder and read it back."""
        if not self.checkpoint_keyed:
            return df
        import uuid

        from ledgermatch.session import shared_dir

        path = f"{shared_dir(df.sparkSession)}/ledgermatch/pinned-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    # loading -------------------------------------------------------------
    @cached_property
    def client_flat(self) -> DataFrame:
        return staging.flatten_client_events(self.raw.client_events)

    @cached_property
    def server_flat(self) -> DataFrame:
        return staging.flatten_server_logs(self.raw.server_logs)

    @cached_property
    def keyed_client_events(self) -> DataFrame:
        if self._keyed_client is not None:
            return self._keyed_client
        return self._pin(staging.keyed_client_events(staging.flatten_client_events(staging.cluster_by_key(self.raw.client_events, "event_id"))))

    @cached_property
    def keyed_server_logs(self) -> DataFrame:
        if self._keyed_server is not None:
            return self._keyed_server
        return self._pin(staging.keyed_server_logs(staging.flatten_server_logs(staging.cluster_by_key(self.raw.server_logs, "tx_id"))))

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine(self.client_flat, "client_events", "event_id").unionByName(
            staging.quarantine(self.server_flat, "server_logs", "tx_id")
        )

    # lookups ---------------------------------------------------------------
    @cached_property
    def event_types(self) -> DataFrame:
        return typed_event_types(self.raw.event_types)

    @cached_property
    def traffic_sources(self) -> DataFrame:
        return typed_traffic_sources(self.raw.traffic_sources)

    # staging and intermediate ---------------------------------------------
    @cached_property
    def stg_client_events(self) -> DataFrame:
        return self.keyed_client_events.drop("received_at", "batch_file")

    @cached_property
    def stg_server_logs(self) -> DataFrame:
        return self.keyed_server_logs.drop("received_at", "batch_file")

    @cached_property
    def int_events_enriched(self) -> DataFrame:
        return marts.int_events_enriched(self.stg_client_events, self.event_types, self.traffic_sources)

    @cached_property
    def int_user_transaction_summary(self) -> DataFrame:
        return marts.int_user_transaction_summary(self.stg_server_logs)

    # marts -----------------------------------------------------------------
    @cached_property
    def fct_reconciliation(self) -> DataFrame:
        return reconcile.fct_reconciliation(self.stg_server_logs, self.stg_client_events)

    @cached_property
    def fct_revenue_summary(self) -> DataFrame:
        return marts.fct_revenue_summary(self.fct_reconciliation)

    @cached_property
    def fct_user_journey(self) -> DataFrame:
        return marts.fct_user_journey(self.int_events_enriched, self.stg_server_logs)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.int_events_enriched, self.stg_server_logs)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.int_events_enriched)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.stg_server_logs)

    MARTS = ("fct_reconciliation", "fct_revenue_summary", "fct_user_journey", "dim_users", "dim_products", "dim_dates")
    VIEWS = ("stg_client_events", "stg_server_logs", "int_events_enriched", "int_user_transaction_summary")
    LOOKUPS = ("event_types", "traffic_sources")

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)
