SELECT transaction_hash, keys[6] AS liquidator FROM ${typed_log} WHERE is_emitter AND kind = 'liquidation' GROUP BY ALL
