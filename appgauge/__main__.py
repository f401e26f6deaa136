"""Entry point for `python -m appgauge` and `spark-submit`."""

from appgauge.cli import main

if __name__ == "__main__":
    main()
