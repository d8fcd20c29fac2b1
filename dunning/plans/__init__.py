"""End-to-end jobs over a data folder holding raw_transactions.parquet,
uploaded_invoices.parquet and model_members.parquet. Each job takes a
SparkSession and the folder and returns a DataFrame."""
