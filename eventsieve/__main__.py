"""Entry point for ``python -m eventsieve`` and ``spark-submit``."""

from eventsieve.cli import main

if __name__ == "__main__":
    main()
