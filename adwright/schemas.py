"""Record layouts shared by the jobs.

The ad record has 25 leaves: top-level price and dates, an ``autoData``
record of 14 vehicle fields, make and model ids and names, a link, and a
``stateData`` record of 3 location fields. Names are case-sensitive and
uneven (``gearBoxId`` next to ``gearboxName``). Fields marked optional may be
null; the rest are required by the ad schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()

# Ad leaves in schema order: (path, type, required).
AD_LEAVES: list[tuple[str, T.DataType, bool]] = [
    ("USD", INT, True),
    ("addDate", STR, True),
    ("soldDate", STR, False),
    ("autoData.year", INT, True),
    ("autoData.isSold", BOOL, True),
    ("autoData.autoId", INT, True),
    ("autoData.bodyId", INT, True),
    ("autoData.raceInt", INT, True),
    ("autoData.fuelId", INT, True),
    ("autoData.fuelNameEng", STR, False),
    ("autoData.gearBoxId", INT, False),
    ("autoData.gearboxName", STR, False),
    ("autoData.driveId", INT, False),
    ("autoData.driveName", STR, False),
    ("autoData.categoryId", INT, True),
    ("autoData.categoryNameEng", STR, False),
    ("autoData.subCategoryNameEng", STR, False),
    ("markId", INT, True),
    ("markNameEng", STR, False),
    ("modelId", INT, True),
    ("modelNameEng", STR, False),
    ("linkToView", STR, True),
    ("stateData.stateId", INT, True),
    ("stateData.cityId", INT, True),
    ("stateData.regionNameEng", STR, False),
]

# Top-level ad fields in schema order.
AD_FIELDS: list[str] = []
for _path, _t, _r in AD_LEAVES:
    _top = _path.split(".")[0]
    if _top not in AD_FIELDS:
        AD_FIELDS.append(_top)


def _ad_schema() -> T.StructType:
    top: list[T.StructField] = []
    nested: dict[str, list[T.StructField]] = {}
    for path, dtype, _required in AD_LEAVES:
        if "." in path:
            parent, child = path.split(".")
            if parent not in nested:
                nested[parent] = []
                top.append(T.StructField(parent, T.StructType(nested[parent]), True))
            nested[parent].append(T.StructField(child, dtype, True))
        else:
            top.append(T.StructField(path, dtype, True))
    return T.StructType([
        T.StructField(f.name, T.StructType(nested[f.name]), True)
        if f.name in nested else f for f in top])


AD_SCHEMA: T.StructType = _ad_schema()

# A stored archive document: id, arrival order, ingest time, then the ad.
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("_id", STR), T.StructField("seq", T.LongType()),
     T.StructField("ingested_at", T.TimestampType())] + list(AD_SCHEMA.fields))

# Parameters that identify a saved search; the repeat interval is not one.
SEARCH_PARAMS = ["make", "model", "version", "yearFrom", "yearTo", "powerFrom",
                 "powerTo", "powerType", "zip", "zipRadius", "priceTo"]

# Stored listing, in the listings collection's column order.
LISTING_COLUMNS = ["_id", "make", "model", "mileage", "fuel_type",
                   "first_registration", "price", "zip", "ad_link", "location",
                   "createdAt"]

# Avro schema id under which ads are framed on the topic.
AD_SCHEMA_ID = 7
