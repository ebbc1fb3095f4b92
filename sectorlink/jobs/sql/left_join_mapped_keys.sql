SELECT e.*, earlier.released_on AS predecessor_released_on
FROM editions e LEFT JOIN editions earlier ON earlier.edition_id = e.predecessor_id
