"""Pure DataFrame -> DataFrame building blocks of the pipeline and reports."""
