"""Jobs over nested restaurant records (``restaurants``) and document collections.

A record is ``restaurant_id, address{building, coord[lon, lat], street, zipcode}, borough,
cuisine, name``. Collections are written through ``DocumentStore``; here they are JSON folders
below the shared checkpoint folder, and ``mongodb`` with its options on a cluster that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trailmark.context import fresh_path, read_table
from trailmark.operators import dedup
from trailmark.operators.documents import RESTAURANT_TYPE, flatten_restaurants
from trailmark.sources.documents import DocumentStore

RESTAURANT_DOCUMENT = StructType([StructField("restaurant_id", LongType())]
                                 + list(RESTAURANT_TYPE.fields))
DOCUMENT_COLUMNS = ["restaurant_id", "address", "borough", "cuisine", "name"]


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested restaurant records."""
    return read_table(spark, data_dir, "restaurants")


FLAT_RESTAURANTS_SQL = """
SELECT restaurant_id, address.building AS building, address.coord[1] AS lon,
       address.coord[2] AS lat, address.street AS street, address.zipcode AS zipcode,
       borough, cuisine, name
FROM restaurants
"""


def flat_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants with address fields as columns and the coordinate pair split in two."""
    return flatten_restaurants(restaurants(spark, data_dir))


ALL_RESTAURANTS_SQL = """
SELECT restaurant_id, address, borough, cuisine, name FROM restaurants
"""


def restaurant_collection_overwrite(spark: SparkSession, data_dir: str,
                                    store: DocumentStore | None = None) -> DataFrame:
    """Load every restaurant as one document, replacing the collection; read it back.

    The load runs twice, so the result also shows that a rerun leaves one copy.
    """
    store = store or DocumentStore("json", fresh_path(spark, "restaurants-collection"))
    docs = restaurants(spark, data_dir).select(*DOCUMENT_COLUMNS)
    store.overwrite(docs)
    store.overwrite(docs)
    return store.read(spark, RESTAURANT_DOCUMENT).select(*DOCUMENT_COLUMNS)


APPENDED_SHAPES_SQL = """
SELECT restaurant_id, address, borough, cuisine, name FROM restaurants
UNION ALL
SELECT restaurant_id, NULL, NULL, cuisine, name FROM restaurants
"""


def appended_shapes(spark: SparkSession, data_dir: str,
                    store: DocumentStore | None = None) -> DataFrame:
    """Append full documents, then short ones (id, cuisine, name) to one collection; read back
    their union with the full shape."""
    store = store or DocumentStore("json", fresh_path(spark, "restaurant-shapes"))
    r = restaurants(spark, data_dir)
    store.append(r.select(*DOCUMENT_COLUMNS))
    store.append(r.select("restaurant_id", "cuisine", "name"))
    return store.read(spark, RESTAURANT_DOCUMENT).select(*DOCUMENT_COLUMNS)


FIRST_RESTAURANT_PER_NAME_ZIP_SQL = """
SELECT restaurant_id, name, address.zipcode AS zipcode, address, borough, cuisine
FROM restaurants
QUALIFY row_number() OVER (PARTITION BY name, address.zipcode ORDER BY restaurant_id) = 1
"""


def first_restaurant_per_name_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One restaurant per (name, zipcode), the least registry id."""
    r = restaurants(spark, data_dir).select(
        "restaurant_id", "name", F.col("address.zipcode").alias("zipcode"),
        "address", "borough", "cuisine")
    return dedup.first_per_key(r, ["name", "zipcode"], ["restaurant_id"])
