"""Entry point for ``python -m streamgauge`` and ``spark-submit``."""

from streamgauge.cli import main

if __name__ == "__main__":
    main()
