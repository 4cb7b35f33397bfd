"""Sources: landed tables, topic records (Kafka or folders in Kafka's row shape),
JSON decoding of topic records and feed documents, and consumer-group offsets."""
