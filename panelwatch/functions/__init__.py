"""Scalar helpers that build Spark SQL expression strings.

Strings can be composed without a Spark session, so rules can be declared at import time or stored in
config. Each expression also reaches the JVM in a single call instead of one call per operator.
"""
