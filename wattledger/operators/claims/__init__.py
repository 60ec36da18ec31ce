"""Insurance claims: transform outage records into tracker rows and report write outcomes."""
