"""Statistical and machine learning models for detecting panel errors that fixed rules miss."""
