"""Command-line entry points, for ``spark-submit``.

    spark-submit --py-files geolens.zip geolens/cli.py user ZONES EVENTS OUTPUT
    spark-submit geolens/cli.py zone   ZONES EVENTS OUTPUT
    spark-submit geolens/cli.py friend ZONES EVENTS OUTPUT [--as-of 2024-02-01T00:00:00]
    spark-submit geolens/cli.py refresh ZONES EVENTS OUTPUT_DIR [--as-of ...]

ZONES is the ``;``-separated city file (or a Parquet table), EVENTS the
Parquet event log, OUTPUT the mart directory, replaced whole. ``--help`` lists
the settings: friend radius, time zone, length of a long stay and where to keep
rejected rows of the city file.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="geolens")
    p.add_argument("job", choices=["user", "zone", "friend", "refresh"])
    p.add_argument("zones")
    p.add_argument("events")
    p.add_argument("output")
    p.add_argument("--as-of", default=None, help="run time stamped on friend suggestions (UTC)")
    p.add_argument("--radius-km", type=float, default=None, help="greatest distance of suggested friends")
    p.add_argument("--tz", default=None, help="time zone of local times, or 'own' for that of each user's city")
    p.add_argument("--long-stay-dates", type=int, default=None, help="active dates that make a visit a home")
    p.add_argument("--rejected-zones", default=None, help="folder for unusable rows of the city file (default: beside the marts)")
    args = p.parse_args(argv)

    from geolens.plans import marts
    from geolens.session import build_session
    from geolens.sources.events import canonical_events, read_raw_events

    spark = build_session(f"geolens-{args.job}")
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    chosen = {"radius_km": args.radius_km, "tz": args.tz, "long_stay_dates": args.long_stay_dates}
    settings = marts.Settings(**{k: None if v == "own" else v for k, v in chosen.items() if v is not None})
    if args.job == "refresh":
        rejected = args.rejected_zones or f"{args.output.rstrip('/')}/{marts.REJECTED_FOLDER}"
        zones = marts.read_lookup(spark, args.zones, rejected)
        events = canonical_events(read_raw_events(spark, args.events))
        for row in marts.refresh_marts(spark, zones, events, args.output, as_of, settings).collect():
            print(f"{row.mart}\t{row.rows}")
    else:
        rows = marts.run_mart(spark, args.job, args.zones, args.events, args.output, as_of, settings,
                              args.rejected_zones)
        print(f"{args.job}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
