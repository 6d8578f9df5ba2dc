"""Fixed schemas shared by readers and operators."""

from pyspark.sql import types as T

# Columns of an uploaded demand file, in file order.
HISTORY_FILE_SCHEMA = T.StructType([
    T.StructField("week", T.LongType()),
    T.StructField("center_id", T.LongType()),
    T.StructField("meal_id", T.LongType()),
    T.StructField("checkout_price", T.DoubleType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("emailer_for_promotion", T.IntegerType()),
    T.StructField("homepage_featured", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("demand", T.DoubleType()),
])

HISTORY_FILE_COLUMNS = [f.name for f in HISTORY_FILE_SCHEMA.fields]

# The stored history table: the file columns plus the owning file and tenant.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("user_id", T.LongType())]
    + HISTORY_FILE_SCHEMA.fields
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Defaults for demand-file columns a file may lack.
HISTORY_DEFAULTS = {
    "meal_id": 0,
    "week": 1,
    "center_id": 1,
    "checkout_price": 100.0,
    "base_price": 100.0,
}
