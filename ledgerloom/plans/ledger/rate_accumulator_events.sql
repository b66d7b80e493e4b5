SELECT * EXCLUDE (accumulator_units) FROM ${decode_rate_accumulators}
