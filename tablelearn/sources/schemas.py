"""Explicit input schemas. Schema inference is never used."""

LINES_SCHEMA = "line_id BIGINT, line_text STRING"
MESSAGES_SCHEMA = (
    "partition_no INT, msg_offset BIGINT, sent_at TIMESTAMP_NTZ, payload BINARY"
)

# Number of features per ICU stay.
N_BIOSIGNALS = 21

# Flower measurement columns, in feature vector order.
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWER_FIELDS = ", ".join([*(f"{name} DOUBLE" for name in MEASURES), "species STRING"])
FLOWERS_SCHEMA = f"sample_id BIGINT, {FLOWER_FIELDS}"

INPUT_SCHEMAS = {
    "rating_lines": LINES_SCHEMA,
    "personal_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "ratings": "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at TIMESTAMP_NTZ",
    "personal_ratings": "user_id BIGINT, movie_id BIGINT, rating FLOAT",
    "movies": "movie_id BIGINT, title STRING, genre STRING",
    "icu_train_lines": LINES_SCHEMA,
    "icu_test_lines": LINES_SCHEMA,
    "biosignal_messages": MESSAGES_SCHEMA,
    "mortality_models": (
        "model_id BIGINT, saved_at TIMESTAMP_NTZ, intercept DOUBLE, coefficients ARRAY<DOUBLE>"
    ),
    "flowers": FLOWERS_SCHEMA,
}
