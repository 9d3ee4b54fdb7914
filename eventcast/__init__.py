"""Next-event outcome prediction over entity event logs, on Spark.

Raw observation rows are cleaned and rolled up to one event per entity and day;
each event gets leakage-safe history features and a label from the entity's
next event; examples are split chronologically; baselines and class-balanced
Spark ML models are fitted on the training side and evaluated on the test side.
"""

__version__ = "0.1.0"
