"""``python -m tripflow.plans.cli --catalog C --schema S``: preview the source trips."""

from tripflow.plans.job import main

if __name__ == "__main__":
    main()
