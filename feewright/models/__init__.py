"""Models trained on the ledger to impute missing values, forecast costs and prioritize reviews."""
