"""Message sources: a Kafka topic, stored Parquet tables or plain text files."""
