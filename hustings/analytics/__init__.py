"""Reports that explain, smooth and audit the approval metrics."""
