"""Machine learning jobs on ticket data. Training and scoring both run as Spark jobs over all rows."""
