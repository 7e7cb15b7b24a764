"""Entry point. Run as ``python -m staywatch``, or pass this file to ``spark-submit``."""

from staywatch.cli import main

if __name__ == "__main__":
    main()
