"""Models trained on the cluster: forecasting, risk scoring, clustering and recommendations.

Each predictive model is trained only on data before a cut-off date and evaluated on data
after it. ``platewise.models.queries`` runs each of them on a folder of Parquet tables.
"""
