"""Jobs: each reads the stored tables under a base folder, runs operators,
writes the tables the job is responsible for and returns its result."""
