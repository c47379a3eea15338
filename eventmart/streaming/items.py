"""Streaming jobs for item location scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from eventmart.operators.joins import lookup
from eventmart.plans.items.logs import get_valid_scans
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import BIGINT, TIMESTAMP, schema
from eventmart.streaming.job import StreamJob
from eventmart.warehouse import SettingsOrFolder

PLACE_SCHEMA = schema(item_id=BIGINT, mx=BIGINT, dt=TIMESTAMP, mx_type_id=BIGINT)


class ItemLocations(StreamJob):
    """Track each item's latest location by event time. Late scans never overwrite newer ones."""

    name = "item_locations_live"
    logs = ("item_locations",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, settings: SettingsOrFolder) -> None:
        super().__init__(spark, settings)
        self.places = Table(spark, self.path("places"), PLACE_SCHEMA, key=["item_id"])

    def prepare(self, item_locations: DataFrame) -> DataFrame:
        latest_scan = F.max(struct("dt", "mx")).alias("place")
        latest_locations = (
            get_valid_scans(item_locations).groupBy("item_id").agg(latest_scan)
        )
        return latest_locations.select("item_id", "place.*")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.places.merge(lookup(batch_df, self.current_inputs().storage_places))

    def read(self) -> DataFrame:
        return self.places.read()
