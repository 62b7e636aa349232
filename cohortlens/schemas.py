"""Table schemas and the fixed feature order shared by every stage."""

from pyspark.sql import types as T

# The ten clustering and modelling features, in the order used by every
# array column (centres, model coefficients) and every report.
FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_txn_amount",
    "std_txn_amount",
    "digital_ratio",
    "unique_products",
    "avg_balance",
    "age",
    "tenure_months",
]

# Features that are integral counts or recorded integers; the rest are doubles.
INTEGER_FEATURES = {"recency", "frequency", "unique_products", "age", "tenure_months"}

TRANSACTION_COLUMNS = [
    "txn_id",
    "customer_id",
    "transaction_date",
    "amount",
    "channel",
    "product_type",
    "balance",
    "age",
    "tenure_months",
    "loaded_at",
]

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("age", T.LongType()),
        T.StructField("tenure_months", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FEATURE_TABLE = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [
        T.StructField(f, T.LongType() if f in INTEGER_FEATURES else T.DoubleType())
        for f in FEATURES
    ]
)

SCORES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("propensity_score", T.DoubleType()),
        T.StructField("decile", T.IntegerType()),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_iter", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ]
)

CENTRES = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
    ]
)
