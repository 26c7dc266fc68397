"""Small input tables that cover the edge cases allowed by the schemas.

All data is synthetic, including the ping output and the malformed text. Values are sampled from
small pools to produce many ties, duplicates, nulls and hot keys.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from bandledger import codes
from bandledger.sources import schemas
from tests.building import box, write_table

STATES = ["AL", "AL", "AL", "NJ", "TX", "GU", "PR", "tx", "ZZ"]
BRANDS = [
    "Acme",
    "Acme",
    " acme ",
    "ACME",
    'Bell, "B"',
    "Çable",
    "çable",
    "Orbelune",
    " ",
    None,
]
TECHNOLOGIES = [10, 40, 50, 50, 60, 61, 61, 70, 71, 72, 0, 99]
SPEEDS = [None, -1.0, 0.0, 3.0, 20.0, 25.0, 100.0, 100.0, 940.5]
AMOUNTS = [
    None,
    "?",
    ".",
    "1e5",
    " 120000.50 ",
    "+90000",
    "-5",
    "0",
    "250000",
    "12\n",
    "7.",
]
START = 1_790_000_000

OUTLINES = {
    "AL": [[box(0, 0, 2, 2), box(0.5, 0.5, 1.5, 1.5)], [box(0.75, 0.75, 1.25, 1.25)]],
    "NJ": [[[[2, 0], [4, 0], [3, 1], [4, 2], [2, 2], [2, 0]]]],
    "TX": [[[[-1, 1], [1, 3], [3, 1], [1, -1], [-1, 1]]]],
    "WY": [[box(-179.5, 0, -179, 1)], [box(179, 0, 179.5, 1)]],
    "GU": [[box(-3, 0, -1, 2)]],
}

TRANSCRIPTS = [
    None,
    "",
    "time=10.5 ms\ntime=11.75 ms\ntime=30 ms\n3 packets transmitted, 12.5% packet loss",
    "Reply: time<1ms\r\nReply: time=4ms\r\nLost = 1 (25% loss), then 50% packet loss",
    "time=7ms (0%loss)",
    "time=1.2.3 ms time=. ms Time=5 ms time=9 s 100% packet loss",
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables and return the folder."""
    rng = random.Random(seed)

    def write_random_table(table: schemas.Table, num_rows: int, **pools) -> None:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(num_rows)
        ]
        write_table(folder, table, rows + rows[:5] * (table.row_number is None))

    location_ids = [1] * 40 + list(range(2, 120))
    project_ids = ["p0"] * 10 + [f"p{i}" for i in range(1, 40)]
    technology_labels = [*codes.WIRED, *codes.WIRED, codes.LEO, "fiber", None]
    coordinates = [step / 4 for step in range(-6, 18)]
    link_labels = ["default-link"] * 4 + ["home", "Home", "home ", "büro"]

    write_random_table(
        schemas.AVAILABILITY,
        700,
        location_id=location_ids,
        frn=[f"{i:010}" for i in range(3000)],
        provider_id=[1] * 100 + list(range(2, 300)),
        brand_name=BRANDS,
        technology=TECHNOLOGIES,
        max_advertised_download_speed=SPEEDS,
        max_advertised_upload_speed=SPEEDS,
        state_usps=[*STATES, None],
        block_geoid=[None] * 6
        + ["010010201001000", "010010201002000", "340030001001000", "48"],
        h3_res8_id=[None, "a", "b"],
        source_file=["al_fixed/a.csv", "al_fixed/b.csv", "tx_fixed/a.csv"],
    )
    write_random_table(
        schemas.PRICE_PLANS,
        300,
        sheet=["national", "provider"],
        technology=[*technology_labels, *codes.PLAN_SLUGS, "Fiber "],
        provider=BRANDS,
        plan_name=["Basic", "", None, "Two\nlines"],
        monthly_price_usd=[None, 9.99, 10.0, 50.0, 50.0, 200.0, 235.0],
        advertised_mbps_down=[None, 0.0, 100.0, 280.0],
        as_of=[None, "2026-08", "2026-09"],
        notes=[None, "", "by quote"],
    )
    write_random_table(
        schemas.TOP_PROVIDERS,
        25,
        state_usps=[*STATES, None],
        technology=technology_labels,
        provider=BRANDS,
    )
    write_random_table(
        schemas.STATE_FIGURES,
        50,
        kind=[
            "allocation",
            "allocation",
            "verification",
            "legacy",
            "income",
            "income",
            "Income",
        ],
        source_name=["sheet.csv"],
        state_usps=[*STATES, "WY", None],
        date_text=[None, "?", "2024-01-01", "2025-01-01", "2025-01-01", "03/04/2026"],
        value_text=AMOUNTS,
    )
    write_random_table(
        schemas.PROJECTS,
        40,
        project_id=[*project_ids, "bare", "bare"],
        state_usps=STATES,
        project_type=["L", "l", "M", None, "(blank)"],
        bead_support=[None, 0.0, -700.0, 1261.0, 40_003.0, 1e9 + 7],
    )
    write_random_table(
        schemas.FUNDED_LOCATIONS,
        90,
        location_id=[None] * 10 + [1] * 10 + list(range(2, 160)),
        project_id=project_ids,
        technology=TECHNOLOGIES,
        state_usps=STATES,
    )
    write_random_table(
        schemas.UNFUNDED_LOCATIONS,
        120,
        location_id=[None] * 20 + [*location_ids, 900, 901, 902],
        classification=[0, 1, None],
        reason=[1, 3, 4, 5, 5, 7, 98, 99],
        state_usps=STATES,
    )
    write_random_table(
        schemas.INSTITUTIONS,
        300,
        entity_name=[None, "", "Oak School", " OAK SCHOOL ", "Elm Library", "42"],
        type_code=["S", "S", "L", "s", "X", "School", None],
        state_usps=[*STATES, "AS"],
        latitude=[None, 0.0, 0.0, 1.005, 1.01, *coordinates],
        longitude=[None, 0.0, 0.0, 1.005, 1.03, *coordinates],
    )
    write_random_table(
        schemas.SAMPLES,
        900,
        ts=[START + 1800.0 * step for step in range(150)],
        link_label=link_labels,
        download_mbps=[None, None, 1.37, 100.0, 310.11],
        upload_mbps=[None, None, 20.0, 3.5],
        latency_avg_ms=[None, 12.25],
        latency_jitter_ms=[None, 0.0, 4.0],
        packet_loss_pct=[None, *[0.0] * 12, 10.0, 100.0],
    )

    probes = [
        {
            "probe_id": probe_id,
            "probed_at": datetime.fromtimestamp(START, timezone.utc)
            + timedelta(hours=7 * rng.randrange(9), microseconds=rng.randrange(2)),
            "link_label": rng.choice(link_labels),
            "down_bytes": rng.choice([None, 0, 10_000_000]),
            "down_seconds": rng.choice([None, 0.0, 0.731]),
            "up_bytes": 5_000_000,
            "up_seconds": rng.choice([0.0, 2.3]),
            "ping_output": rng.choice(TRANSCRIPTS),
        }
        for probe_id in range(120)
    ]
    write_table(folder, schemas.PROBE_LOG, probes)

    quadkeys = {"0231" * 3 + "".join(rng.choices("0123", k=4)) for _ in range(120)} | {
        "02x"
    }
    releases = [(2025, 3), (2025, 4), (2026, 1), (2026, 2), (2026, 3)]
    tiles = [
        {
            "quadkey": quadkey,
            "network_type": network,
            "data_year": year,
            "data_quarter": quarter,
            "tile_x": rng.choice([None, 179.25, 1.04, *coordinates]),
            "tile_y": rng.choice([None, *coordinates[:16]]),
            "avg_d_kbps": rng.choice(
                [None, 0, 99_999, 100_000, rng.randrange(900_000)]
            ),
            "avg_u_kbps": rng.choice([None, 19_999, 20_000, 50_000]),
            "avg_lat_ms": rng.choice([None, 10, 15]),
            "tests": rng.choice([0, 1, 1, 5, 300]),
        }
        for quadkey in sorted(quadkeys)
        for network, num_releases in [("fixed", 5), ("mobile", 4), ("Fixed wifi", 1)]
        for year, quarter in releases[:num_releases]
        if rng.random() < 0.8
    ]
    write_table(folder, schemas.SPEED_TILES, tiles)

    current_offers = pq.read_table(folder / "availability.parquet").to_pylist()
    earlier_offers = [
        offer
        | {"filing_period": period}
        | rng.choice([{}, {}, {speed_col: rng.choice(SPEEDS)}])
        for period in ("2024-12", "2025-06", "2025-06", "2019-06")
        for speed_col in (
            "max_advertised_download_speed",
            "max_advertised_upload_speed",
        )
        for offer in rng.sample(current_offers, 200)
    ]
    discontinued_offers = [
        offer | {"location_id": offer["location_id"] + 7}
        for offer in earlier_offers[::9]
    ]
    write_table(
        folder, schemas.EARLIER_AVAILABILITY, earlier_offers + discontinued_offers
    )
    count_pools = dict.fromkeys(
        list(schemas.AGENCY_OVERVIEWS.columns)[2:], [None, 0, 0, 1, 30]
    )
    write_random_table(schemas.AGENCY_OVERVIEWS, 12, state_usps=STATES, **count_pools)

    boundaries = [
        {"state_usps": state, "state_name": f'État "{state}"', "polygons": polygons}
        for state, polygons in OUTLINES.items()
    ]
    return write_table(folder, schemas.BOUNDARIES, boundaries)
