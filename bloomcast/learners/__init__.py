"""Small NumPy learners that run inside grouped Spark tasks, one model per group.

Each series is short (about twelve rows a year), so a whole fit fits in one task; Spark
spreads the many groups (series, target, candidate, fold) over the cluster. The methods
follow their published descriptions: CART trees and random forests (Breiman 2001),
L2-regularised multinomial logistic regression, a one-layer network with batch
normalisation and dropout trained by Adam (Ioffe and Szegedy 2015; Srivastava et al.
2014; Kingma and Ba 2015), and the nearest-neighbour mutual-information estimator for a
discrete label (Ross 2014).
"""
