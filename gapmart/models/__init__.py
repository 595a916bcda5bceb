"""Statistical models fitted to the reported data, with DataFrame inputs and outputs."""
