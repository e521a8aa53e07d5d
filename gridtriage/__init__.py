"""Criticality scoring of a utility's electrical equipment on Apache Spark."""
