-- Every topic record, undecoded, once per (topic, partition, offset).
SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_records
