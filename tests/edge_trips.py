"""Hand-made trip rows covering every cleaning fate; none are real trips.

Each row's medallion is its name.  Coordinates are points around the city
inside the grid unless the row tests the grid.
"""

EDGE_CSV = """\
r01,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r02,h,2013-01-01 12:00:00,2013-01-01 12:10:00,600,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r03,h,2013-01-01 12:10:00,2013-01-01 12:30:00,1200,2.0,-73.9854,40.7581,-73.7781,40.6413,CSH,9,0,0,0,0,9
r04,h,2013-01-01 12:06:00,2013-01-01 12:21:00,900,2.0,-73.7781,40.6413,-73.9855,40.758,CSH,9,0,0,0,0,9
r05,h,2013-01-01 12:15:00,2013-01-01 12:14:00,-60,2.0,-73.9855,40.758,-73.9683,40.7851,CSH,9,0,0,0,0,9
r06,h,2013-01-01 11:59:59,2013-01-01 12:10:00,601,2.0,-73.9855,40.758,-73.9683,40.7851,CSH,9,0,0,0,0,9
r07,h,2013-01-01 12:10:00,2013-01-01 12:10:00,0,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r08,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,0.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r09,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,-9
r10,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.9855,40.7851,CSH,9,0,0,0,0,9
r11,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.9683,40.758,CSH,9,0,0,0,0,9
r12,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,0,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r13,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.7781,,CSH,9,0,0,0,0,9
r14,h,2013-01-01 12:40:00,2013-01-01 13:00:00,1200,2.0,-73.9855,40.758,-73.0,40.6413,CSH,9,0,0,0,0,9
r15,h,not-a-time,2013-01-01 12:20:00,900,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9
r16,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0,-73.9683,40.7851,-73.7781,40.6413,CSH,9,0,0,oops,0,9
r17,h,2013-01-01 12:05:00,2013-01-01 12:20:00,900,2.0
"""


def write_edge_csv(folder: str) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "trips.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(EDGE_CSV)
    return path
