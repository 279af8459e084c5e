"""Models trained on published fixes using Spark ML and plain aggregations."""
