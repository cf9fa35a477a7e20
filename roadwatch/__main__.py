"""Entry point for `python -m roadwatch` and `spark-submit roadwatch/__main__.py`."""

from roadwatch.cli import main

if __name__ == "__main__":
    main()
