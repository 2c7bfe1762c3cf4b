"""A Spark data lake for studying how the energy rating of homes relates to their sale price."""

__version__ = "0.1.0"
