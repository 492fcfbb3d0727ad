"""Run with ``python -m fleetpace``, or pass this file to ``spark-submit``."""

from fleetpace.cli import main

if __name__ == "__main__":
    main()
