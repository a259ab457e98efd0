"""The warehouse models: staging, the star schema, the KPI mart and the jobs that build them."""
