FROM ${lending_events}
