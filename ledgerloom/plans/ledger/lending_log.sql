SELECT * FROM ${typed_log} WHERE is_emitter AND kind IN ('position', 'liquidation') AND date >= DATE '2024-07-01'
