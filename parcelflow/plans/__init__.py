"""Models and jobs: the star schema, analytics and the load runs."""
