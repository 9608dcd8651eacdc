"""Input sources: the Kafka topic, stored datasets, and streaming replay of those datasets."""
