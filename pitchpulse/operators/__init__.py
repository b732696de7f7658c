"""DataFrame -> DataFrame building blocks of the attention reports and audits."""
