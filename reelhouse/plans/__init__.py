"""The jobs: loading, curating, reports, questions on silver, corrections and checks."""
