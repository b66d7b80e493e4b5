WITH chosen AS (FROM ${typed_log} WHERE is_emitter) FROM ${raw_event_text}
