"""Spark jobs that turn sparse market price reports into back-tested forecasts."""
