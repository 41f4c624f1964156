"""DataFrame operators shared by the jobs. Each stays distributed even when keys are skewed."""
