"""Spark jobs for solar flares, coronal mass ejections, geomagnetic storms and Kp readings."""

__version__ = "0.1.0"
