SELECT DISTINCT * FROM protocol_contracts WHERE protocol IS NOT NULL
