"""Film-catalogue lakehouse on Spark: loading deliveries, curated tables, reports and row history."""
