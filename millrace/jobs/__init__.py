"""Ready-made jobs over an archive of feeds about people.

Each public function takes a session and the archive's folder, runs real streams over the whole
feeds, and returns what they wrote. Beside each module, a `*_sql` module states the same results in
plain SQL for DuckDB, which the tests compare them with.
"""
