-- The billing lines with their three times read: paid_at, admitted_at and discharged_at.
WITH matched AS (
    SELECT *,
        regexp_extract(trim(ngay_thu, ' '),
            '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{3}))?)?$',
            ['y', 'm', 'd', 'h', 'mi', 's', 'ms']) AS iso,
        regexp_extract(trim(ngay_thu, ' '),
            '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
            ['d', 'm', 'y', 'h', 'mi', 's']) AS dmy
    FROM billing_lines
), parts AS (
    SELECT * EXCLUDE (iso, dmy),
        {
            'on': try_cast(
                concat(iso.y, dmy.y, '-', iso.m, dmy.m, '-', iso.d, dmy.d) AS DATE),
            'h': coalesce(try_cast(iso.h || dmy.h AS BIGINT), 0),
            'mi': coalesce(try_cast(iso.mi || dmy.mi AS BIGINT), 0),
            's': coalesce(try_cast(iso.s || dmy.s AS BIGINT), 0),
            'ms': coalesce(try_cast(iso.ms AS BIGINT), 0)
        } AS paid
    FROM matched
), offsets AS (
    SELECT * EXCLUDE (paid),
        [{
            'whole': (paid.on - DATE '1899-12-30')::DOUBLE,
            'ms': if(paid.h < 24 AND paid.mi < 60 AND paid.s < 60 AND year(paid.on) >= 1753,
                ((paid.h * 60 + paid.mi) * 60 + paid.s) * 1000 + paid.ms, NULL)::DOUBLE
        }] || [
            {'whole': trunc(n), 'ms': trunc((n - trunc(n)) * 1000 * 60 * 60 * 24)}
            FOR n IN [ngay_vao, ngay_ra]
        ] AS offsets
    FROM parts
), clocked AS (
    SELECT * EXCLUDE (offsets),
        [
            if(year(t) BETWEEN 1753 AND 9999, t, NULL)
            FOR t IN [
                TIMESTAMP '1899-12-30'
                    + to_days(if(abs(o.whole) < 1e7, o.whole, NULL)::INT)
                    + to_milliseconds(floor((10 * floor((3 * o.ms + 5) / 10) + 1) / 3))
                FOR o IN offsets
            ]
        ] AS times
    FROM offsets
)
SELECT * EXCLUDE (times), times[1] AS paid_at, times[2] AS admitted_at, times[3] AS discharged_at
FROM clocked
