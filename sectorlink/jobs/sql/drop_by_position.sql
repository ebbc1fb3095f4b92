SELECT * EXCLUDE (c4) FROM raw_bridge
