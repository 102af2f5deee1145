"""Entry point for ``python -m sensorlake``; this file can also be passed to ``spark-submit``."""

from sensorlake.cli import main

if __name__ == "__main__":
    main()
