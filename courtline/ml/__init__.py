"""The match win-probability model on Spark ML."""
