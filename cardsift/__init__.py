"""Card-fraud detection on Spark: layered ingestion, features, training, selection and monitoring."""
