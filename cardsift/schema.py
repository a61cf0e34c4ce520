"""Column names, types and defaults shared by all jobs."""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

KEY = "txn_id"
MERCHANT = "merchant_id"
TXN_AT = "txn_at"
BATCH_DATE = "batch_date"
RECEIVED_AT = "received_at"
AMOUNT = "amount"
LABEL = "fraud_class"
FEATURES = ("elapsed_s", *(f"v{i}" for i in range(1, 29)), AMOUNT)

INGESTED_AT = "ingestion_timestamp"
CLEANED_AT = "create_silver_timestamp"
AUDIT_COLUMNS = (INGESTED_AT, CLEANED_AT)

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold"
VECTOR = "features"
SCORE = "probability_one"
PREDICTION = "prediction"
MODEL_ID = "model_id"

DEFAULT_SEED = 42

CSV_SCHEMA = StructType(
    [
        StructField(KEY, LongType()),
        StructField(MERCHANT, LongType()),
        *(StructField(name, DoubleType()) for name in FEATURES),
        StructField(LABEL, IntegerType()),
    ]
)
