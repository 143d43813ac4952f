"""Role and segment models, trained with Spark ML on the full dataset."""
