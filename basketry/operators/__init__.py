"""DataFrame -> DataFrame building blocks: cleaning, dimensions, marts,
joins, global ordering, data contracts, drift tests, segmentation, churn
modelling, evaluation, tree explanations and scoring."""
