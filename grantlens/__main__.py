"""Entry point for ``python -m grantlens`` and for ``spark-submit``."""

from grantlens.cli import main

if __name__ == "__main__":
    main()
