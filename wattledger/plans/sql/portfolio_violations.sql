-- uses: settled_portfolios, settled_sites, sound_tariffs
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id, billing_month, meter_id) AS listings
    FROM settled_portfolios
    JOIN settled_sites USING (portfolio_id)
), offences AS (
    SELECT portfolio_id, billing_month, unnest([
        if(well_formed, NULL, 'bad_month'),
        if(trim(generator_name, ' ') != '' AND trim(generator_meter, ' ') != '', NULL, 'missing_generator'),
        if(capacity_mw > 0, NULL, 'bad_capacity'),
        if(portfolio_id IN (SELECT portfolio_id FROM settled_sites), NULL, 'no_sites'),
        if(tariff_id IN (FROM sound_tariffs), NULL, 'bad_tariff')
    ]) AS rule
    FROM settled_portfolios
    UNION ALL
    SELECT portfolio_id, billing_month, unnest([
        if(trim(site, ' ') != '' AND trim(meter_id, ' ') != ''
            AND trim(provider, ' ') != '', NULL, 'missing_site_field'),
        if(allocation_pct BETWEEN 0 AND 100, NULL, 'bad_share'),
        if(listings > 1 AND trim(meter_id, ' ') != '', 'duplicate_meter', NULL)
    ])
    FROM members
)
SELECT portfolio_id, billing_month, rule, count(*) AS n FROM offences WHERE rule IS NOT NULL GROUP BY ALL
