"""Queries under test, with reference SQL for those that have exact results."""

from orderlake.queries import (
    models,
    models_sql,
    quality,
    quality_sql,
    silver,
)

# The reference SQL covers all columns except those listed, which hold free text or model output.
PARTIALLY_EXACT_QUERIES = {
    quality.dq_suite_report: (
        quality_sql.SUITE_METRICS,
        ["actual", "expected", "message"],
    ),
    models.dq_wrong_amount_model: (models_sql.REVIEW_SPLITS, ["score"]),
    models.dq_unsupervised_anomalies: (
        models_sql.RANKED_ORDERS,
        ["anomaly_score", "main_reason", "anomaly_rank"],
    ),
    models.customer_segments: (models_sql.CUSTOMER_PURCHASE_FEATURES, ["segment"]),
    models.customer_repeat_model: (models_sql.CUSTOMERS_AT_CUTOFF, ["score"]),
}

APPROXIMATE_QUERIES = [
    quality.approx_column_cardinality,
    quality.approx_amount_quantiles,
    quality.approx_active_customers,
    quality.approx_hot_keys,
]
