WITH chosen AS (FROM ${typed_log} WHERE kind IN ('position', 'liquidation')) FROM ${raw_event_text}
