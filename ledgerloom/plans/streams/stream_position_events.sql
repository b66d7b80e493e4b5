SELECT DISTINCT * EXCLUDE (liquidator, has_valid_sign) FROM ${lending_events}
