WITH chosen AS ${typed_log} FROM ${raw_event_text}
