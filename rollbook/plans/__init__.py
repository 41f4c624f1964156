"""Physical design: table layouts for data skipping, and metrics for choosing between them."""
