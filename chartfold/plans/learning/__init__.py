"""Models trained on clerical review labels and patient data: matching, gender and anomalies."""
